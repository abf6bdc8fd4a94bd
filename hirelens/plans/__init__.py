"""User-facing pipelines built from the operators."""
