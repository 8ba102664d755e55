"""DataFrame -> DataFrame operators behind every job."""
