"""Business reports: revenue, reviews, dashboard tables, cohorts and RFM."""
