"""Sources and sinks: tables, job plans, the price service, archives, the bar table."""
