"""DataFrame-to-DataFrame operators: ranking, percentiles, budgeted selection, history."""
