"""DataFrame -> DataFrame operators: joins, expansion, sampling, spatial matching."""
