"""Spark jobs for a monthly budget (profit and loss) ledger.

Export files land in Bronze with lineage, a staging view types and recodes
them, Silver keeps the latest clean version of each ledger key (upserted by
month), a reject log quarantines what cannot enter Silver, and Gold tables
summarise Silver for reporting.  Everything runs as DataFrame jobs.
"""
