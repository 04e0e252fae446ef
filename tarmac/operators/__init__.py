"""DataFrame operators over flight reports, corrections and scoring requests."""
