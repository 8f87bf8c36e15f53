"""Job plans: compose operators into the audit's runs and named queries."""
