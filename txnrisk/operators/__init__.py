"""DataFrame-to-DataFrame operators of the transaction risk pipeline."""
