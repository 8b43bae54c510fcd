"""DataFrame-to-DataFrame operators over warehouse tables."""
