"""Writers: the keyed-table store and the topic folder."""
