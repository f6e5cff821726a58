"""Column-level helpers (no UDFs: everything stays in whole-stage codegen)."""
