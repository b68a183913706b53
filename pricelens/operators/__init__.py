"""DataFrame-to-DataFrame operators over sheet lines and observations."""
