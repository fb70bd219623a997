"""Reusable DataFrame operators of the account-risk job."""
