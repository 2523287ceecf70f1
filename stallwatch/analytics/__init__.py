"""Full-history reports on coverage, plans, meetings, contacts and activity."""
