"""Analyses of help centre navigation, self-service and escalation to agents."""
