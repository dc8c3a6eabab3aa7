"""Data quality: constraint enforcement, fact file validation, audits and duplicate accounts."""
