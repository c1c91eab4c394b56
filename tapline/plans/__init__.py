"""The transit pipeline: staging, trips, marts, reports and analyses."""
