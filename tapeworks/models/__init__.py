"""Models fitted on the cluster from bars or the raw trade archive."""
