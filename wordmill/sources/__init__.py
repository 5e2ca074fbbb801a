"""Sources and sinks: input tables, language resources, CSV folders, catalog tables and committed folders."""
