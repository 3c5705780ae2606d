"""DataFrame-to-DataFrame operators over logs, commits, acknowledgements and deliveries."""
