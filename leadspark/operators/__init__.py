"""DataFrame-to-DataFrame jobs over the lead tables and command logs."""
