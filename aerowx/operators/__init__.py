"""DataFrame operators: staging, marts, reports, checks and analyses."""
