"""End-to-end jobs: the register chain, reports, audits and the query entry
points taking a landing folder."""
