"""DataFrame-to-DataFrame operators over the payment, ledger, lineage and repair tables."""
