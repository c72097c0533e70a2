"""Sources and sinks: table folders, CSV uploads and external SQL databases."""
