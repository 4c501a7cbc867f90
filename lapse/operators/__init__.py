"""Table-level operators: anchors, windows, labels, audits, splits, models."""
