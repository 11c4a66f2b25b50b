"""Sources and sinks: table loading, delimited files, landing and export."""
