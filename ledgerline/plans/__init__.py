"""Business jobs: cleaning, KPIs, exceptions, serving, marts, close and transactions."""
