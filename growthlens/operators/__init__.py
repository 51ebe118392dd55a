"""DataFrame-to-DataFrame operators: staging, sessions, attribution, customers, marketing,
experiments, data quality and the analyses read from the marts."""
