"""Storage layer: exports, tables that support upserts, and the cluster's shared working directory."""
