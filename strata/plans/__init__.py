"""Dataset plans of the clean, display and mart layers, audits and quality checks."""
