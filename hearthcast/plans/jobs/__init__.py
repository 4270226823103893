"""End-to-end jobs that read the sources and write reports to an output directory."""
