"""DataFrame -> DataFrame building blocks: calendar, bars, returns, universes, truth,
predictions, quality, analytics, rolling windows, risk, networks, allocation, backtests."""
