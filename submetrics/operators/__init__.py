"""DataFrame-to-DataFrame operators over the table bundle."""
