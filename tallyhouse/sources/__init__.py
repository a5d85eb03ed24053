"""Sources and sinks: feed tables, the landing zone and warehouse tables."""
