"""Personal data in texts: exact patterns, and identifiers found by their context.

Four exact patterns and the public formats and labels of credentials give
the seeds. The words around seeds are the patterns of a graph whose instances
are seeds and other identifier-like tokens. A word is a good pattern if most
of its uses, anywhere in the texts, stand beside an identifier. Scores pass
between patterns and instances a few times; tokens that stand in the context
of well-scored patterns are personal data too. Everything runs in DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

#: Kinds in the order of their report. A match never starts inside a run of its first characters, which keeps
#: the search linear in the length of the text; possessive repeats need no stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "identifier": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+",
}
#: A text without this character or pattern has no match of the kind.
_HINTS = {"email": "@", "phone": "+"}
KINDS = list(PATTERNS)
#: Digits of an identifier-like token.
MIN_DIGITS = 4
#: Published formats of access keys (cloud, code hosting, chat, payment and map services).
KEY_FORMATS = (r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}"
               r"|[sr]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})$")
#: Text that ends so announces a credential.
CREDENTIAL_LABEL = (r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key)"
                    r"[\"']?\s*[:=]\s*[\"']?$")
#: Characters between the words that can be patterns.
BETWEEN_WORDS = r"[^\p{L}_]+"
#: Rounds of scoring; different seeds a pattern needs; scores from which patterns and tokens are trusted.
ROUNDS, MIN_SEEDS, TRUSTED = 3, 5, 0.8
#: Characters looked at on each side of a match for the next word.
CONTEXT_CHARS = 40


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind, each with the length of the text between it and the match before, and its neighbours."""
    pattern = F.lit(PATTERNS[kind])
    between = F.split(text, PATTERNS[kind], -1)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    rows = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, b: F.struct(m.alias("match"), b.alias("before")))
    rows = F.zip_with(rows, F.slice(between, 2, F.size(found)), lambda r, after: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), r["match"].alias("match"),
        F.length(r["before"]).cast("long").alias("gap"),
        F.substring(r["before"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("left"),
        F.substring(after, 1, CONTEXT_CHARS).alias("right")))
    rows = F.transform(rows, lambda r, i: r.withField("nth", i))
    if kind in _HINTS:
        return F.when(F.contains(text, F.lit(_HINTS[kind])), rows)
    return rows


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    """Whether a match meets its kind's other conditions."""
    digits, n = _digits(match), F.length(_digits(match))
    small = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (F.when(kind == KINDS.index("ip"), match.rlike(rf"^{small}(?:\.{small}){{3}}$"))
            .when(kind == KINDS.index("card"), F.when(n.between(12, 19), _passes_luhn(digits)).otherwise(False))
            .when(kind == KINDS.index("phone"), n.between(9, 15))
            .when(kind == KINDS.index("identifier"), n >= MIN_DIGITS)
            .otherwise(True))


def _found(docs: DataFrame) -> DataFrame:
    """A row per valid match with its span and the words beside it, and a row without kind per document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text.alias("text"))
    every = F.flatten(F.filter(F.array(*[_matches(F.col("text"), k) for k in KINDS]), lambda x: x.isNotNull()))
    rows = docs.select("row", "doc_id", F.explode(F.concat(F.array(F.lit(None)), every)).alias("m")).select("row", "doc_id", "m.*")
    in_text = Window.partitionBy("row", "kind").orderBy("nth")
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(in_text))
    identifier = F.col("kind") == KINDS.index("identifier")
    credential = identifier & (F.col("match").rlike(KEY_FORMATS) | F.col("left").rlike(CREDENTIAL_LABEL))
    return (rows.withColumn("seed", F.coalesce(~identifier | credential, F.lit(False)))
            .where(F.col("kind").isNull() | _valid(F.col("kind"), F.col("match")) | credential)
            .select("row", "doc_id", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "seed",
                    F.xxhash64("match").alias("instance"),
                    F.lower(F.regexp_extract("left", r"([\p{L}_]++)[^\p{L}\p{N}_]*+$", 1)).alias("left"),
                    F.lower(F.regexp_extract("right", r"^[^\p{L}\p{N}_]*+([\p{L}_]++)", 1)).alias("right")))


def _apart_from_seeds(found: DataFrame) -> DataFrame:
    """Without the identifier-like tokens that overlap an exact match."""
    other = F.col("kind") == KINDS.index("identifier")
    before = Window.partitionBy("row").orderBy("start", F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    return (found.withColumn("taken", F.max(F.when(~other, F.col("end"))).over(before))
            .withColumn("next", F.min(F.when(~other, F.col("start"))).over(after))
            .withColumn("same", F.max(F.when(~other, F.lit(True))).over(Window.partitionBy("row", "start")))
            .where(F.col("kind").isNull() | ~other | (
                (F.coalesce("taken", F.lit(0)) <= F.col("start")) & F.col("same").isNull()
                & (F.coalesce("next", F.col("end")) >= F.col("end")))).drop("taken", "next", "same"))


def word_uses(docs: DataFrame) -> DataFrame:
    """How often each lower-cased word stands in the texts."""
    words = docs.select(F.explode(F.split(F.lower("text"), BETWEEN_WORDS)).alias("word"))
    return words.where("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("uses"))


def score_instances(edges: DataFrame, uses: DataFrame) -> DataFrame:
    """The instances trusted by their context.

    `edges` has a row per place where a word stands beside an instance:
    word, side, instance, seed and place (a pair of words around an instance).
    `uses` counts each word over all texts (word, uses).

    A pattern is a word on one side. Its score is the sum of its instances'
    scores over all uses of the word, so a word that mostly stands in running
    text says little; patterns with fewer than MIN_SEEDS different seeds say
    nothing yet. A place counts as its better pattern, and an instance has the
    mean score of its places. Trusted instances are seeds from the next round
    on, so that words which only stand beside them become patterns too.
    """
    edges = stored(edges.groupBy("word", "side", "instance", "place")
                   .agg(F.max("seed").alias("seed"), F.count(F.lit(1)).alias("times")), "context_graph")
    uses = stored(uses.join(edges.select("word").distinct(), "word", "left_semi"), "word_uses")
    links = edges.groupBy("word", "side", "instance").agg(
        F.max(F.col("seed").cast("double")).alias("score"), F.sum("times").alias("times"))
    scores, trusted = links, None
    for step in range(ROUNDS):
        patterns = (scores.groupBy("word", "side")
                    .agg(F.count_if(F.col("score") == 1).alias("seeds"), F.sum(F.col("score") * F.col("times")).alias("beside"))
                    .where(F.col("seeds") >= MIN_SEEDS).join(uses, "word")
                    .select("word", "side", F.least(F.col("beside") / F.col("uses"), F.lit(1.0)).alias("trust")))
        instances = (edges.where("not seed").join(patterns, ["word", "side"])
                     .groupBy("instance", "place").agg(F.max("trust").alias("trust"))
                     .groupBy("instance").agg(F.avg("trust").alias("trust"))
                     .withColumn("trust", F.when(F.col("trust") >= TRUSTED, 1.0).otherwise(F.col("trust"))))
        if trusted is not None:
            instances = instances.unionByName(trusted).groupBy("instance").agg(F.max("trust").alias("trust"))
        instances = stored(instances, f"scores_{step}")
        trusted = instances.where(F.col("trust") == 1)
        scores = links.join(instances, "instance", "left").select(
            "word", "side", "instance", "times", F.greatest("score", F.coalesce("trust", F.lit(0.0))).alias("score"))
    return trusted.select("instance")


def _report(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every text, read whole.

    Reads doc_id and text; other columns are ignored and a null text is
    empty. Returns a row per input row: doc_id, n_email, n_ip, n_card and
    n_phone (exact matches), n_identifier (credentials, and tokens found by their context),
    base_sha256 (checksum of the exact matches' spans) and spans (all of them
    as kind:start:end, in code points from 0, end exclusive).
    """
    found = stored(_apart_from_seeds(_found(docs)), "matches")
    sides = F.array(F.struct(F.col("left").alias("word"), F.lit("left").alias("side")),
                    F.struct(F.col("right").alias("word"), F.lit("right").alias("side")))
    edges = (found.where("kind is not null")
             .select(F.explode(sides).alias("at"), "instance", "seed", F.xxhash64("left", "right").alias("place"))
             .select("at.*", "instance", "seed", "place").where("word <> ''"))
    trusted = score_instances(edges, word_uses(docs))
    spans = (found.where(F.col("kind").isNull() | F.col("seed")).select("row", "doc_id", "kind", "start", "end")
             .unionByName(found.where("kind is not null and not seed").join(trusted, "instance", "left_semi")
                          .select("row", "doc_id", "kind", "start", "end")))
    listed = spans.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), *[F.count_if(F.col("kind") == i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end")))).alias("all"))
    exact = F.filter("all", lambda s: s["kind"] < KINDS.index("identifier"))
    return listed.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2(_report(exact), 256).alias("base_sha256"),
                         _report(F.col("all")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the documents table in `folder`."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
