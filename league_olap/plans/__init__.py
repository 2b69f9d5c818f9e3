"""The football model: star schema views, reports, resolver diagnostics and jobs."""
