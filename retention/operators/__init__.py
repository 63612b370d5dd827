"""DataFrame-to-DataFrame operators over account rows and the run log."""
