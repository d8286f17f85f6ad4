"""DataFrame-to-DataFrame operators: table builds, checks, reports, profiling and audit."""
