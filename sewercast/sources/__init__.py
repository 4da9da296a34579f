"""Sources and sinks: declared-schema table readers, feed cleaning reads,
portal catalog lookups, hand-off files and result folders."""
