"""Multi-step jobs: file profiles and slice verdicts, raw to curated ingest,
backfill and resumption, history exports, keyed upserts and publishing."""
