"""Business reports: the sales dashboard, plus store, product and customer analytics."""
