SELECT received_at,
       if(contains(received_at, 'T'), make_timestamp(epoch_us(try_cast(received_at AS TIMESTAMPTZ))),
          try_cast(received_at AS TIMESTAMP)) AS utc
FROM ais_messages
