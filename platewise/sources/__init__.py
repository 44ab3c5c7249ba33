"""Sources and sinks: raw tables, dated snapshot archives and append-only response logs."""
