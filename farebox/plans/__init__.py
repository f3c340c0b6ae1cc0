"""Domain plans: staging, zone dimension, facts, marts, revenue and cleaning."""
