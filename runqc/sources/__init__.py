"""Reading, writing, browsing and snapshotting warehouse tables."""
