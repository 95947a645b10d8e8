"""DataFrame -> DataFrame operators over listings and warehouse tables."""
