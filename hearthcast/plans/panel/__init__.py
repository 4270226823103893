"""Build, refresh and audit the panels derived from the sheets and national series."""
