SELECT user_id, event_type, time, insert_id, {'feature': feature} AS event_properties,
       to_json({'user_id': user_id, 'event_type': event_type, 'time': time, 'insert_id': insert_id,
                'event_properties': {'feature': feature}})::VARCHAR AS event_json
FROM ${exportable_events}
