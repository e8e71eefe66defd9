"""Building blocks of the reports: entry rollups, dimension lookups, measures and audits."""
