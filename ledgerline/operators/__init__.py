"""DataFrame -> DataFrame operators of the change-log, linking and reporting jobs."""
