"""The queries: cohorts, eligibility, the two funnel reports and what derives from them."""
