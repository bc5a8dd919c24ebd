"""Jobs: the lake pipeline and one runnable job per published table or report."""
