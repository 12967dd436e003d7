"""Jobs that write tables and exports, and the per-report entry points."""
