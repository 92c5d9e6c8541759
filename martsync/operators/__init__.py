"""DataFrame-to-DataFrame operators: conform, versions, marts and checks."""
