"""Product catalogue analytics: prices, sales ranks, links and labels."""
