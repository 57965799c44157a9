"""DataFrame operators: schema conformance, top-1 per group, timelines and
graph components."""
