"""DataFrame -> DataFrame operators of the session analysis and its reports."""
