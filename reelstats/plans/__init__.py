"""Report and job plans built from the operators, one module per subject area."""
