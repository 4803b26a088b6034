"""Sources and sinks: declared source schemas, table loading, SQL files, result writers."""
