"""Sources and sinks: delivered feeds in, clean tables and forecasts out."""
