"""Reconciliation of the raw store, audit log, conformed tables, snapshots and warehouse."""
