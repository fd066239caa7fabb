"""Car body workshops: costs, labour, lead times and delays of repair jobs."""
