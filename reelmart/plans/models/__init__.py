"""Statistical models of prices, demand and customers, with distributed training and scoring."""
