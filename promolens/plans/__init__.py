"""Jobs of the offer test: cleaning, the fact table, reports, attribution and audits."""
