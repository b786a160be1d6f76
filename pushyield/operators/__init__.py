"""DataFrame -> DataFrame operators of the allocation and its reports."""
