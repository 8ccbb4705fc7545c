"""Reading inputs with declared schemas, shard scans, payout gates and stored outputs."""
