"""DataFrame -> DataFrame operators: metrics, hierarchy, waterfalls, audits."""
